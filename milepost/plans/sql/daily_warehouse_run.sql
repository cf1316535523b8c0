WITH accidents AS (SELECT year(data_inversa) AS ano, * FROM ({{_cleaned_files}}) WHERE uf IS NOT NULL)
{{_state_year_totals}}
