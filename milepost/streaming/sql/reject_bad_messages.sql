SELECT * FROM ({{_judged_messages}}) WHERE error_type IS NOT NULL
