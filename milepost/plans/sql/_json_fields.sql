-- The names and written texts of the flat JSON object in raw_data.
[{'name': replace(regexp_replace(lower(regexp_extract(pair, '^"(?:[^"\\]|\\.)*"') ->> '$'), {{_white_space}}, '', 'g'),
                  ' ', '_'),
  'text': CASE WHEN pair LIKE '%"' THEN json_extract_string('{' || pair || '}', '$.*')[1]
               ELSE nullif(regexp_extract(pair, '[^:\s]+$'), 'null') END}
 FOR pair IN regexp_extract_all(raw_data, '"(?:[^"\\]|\\.)*"\s*:\s*(?:"(?:[^"\\]|\\.)*"|[^,}\s]+)')]
