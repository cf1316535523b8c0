-- Each field of records(origin, fields), read in every way that a field can be read.
WITH stripped AS (
    SELECT origin, field.name AS name, regexp_replace(field.text, {{_white_space}}, '', 'g') AS text
    FROM (SELECT origin, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM records)
    QUALIFY row_number() OVER (PARTITION BY origin, field.name ORDER BY place DESC) = 1
), numbers AS (
    SELECT *, nullif(regexp_extract(replace(text, ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS number
    FROM stripped
)
SELECT origin, name, text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y') END::DATE AS as_date,
       CASE WHEN regexp_full_match(text, '([01]?\d|2[0-3]):\d\d?:\d\d?')
            THEN strftime(try_strptime(text, '%H:%M:%S'), '%H:%M:%S') END AS as_time,
       CASE WHEN number = text THEN TRY_CAST(trunc(TRY_CAST(number AS DOUBLE)) AS INTEGER) END AS as_count,
       TRY_CAST(number AS DECIMAL(10, 3)) AS as_km,
       TRY_CAST(number AS DECIMAL(12, 8)) AS as_degrees,
       nullif(regexp_replace(left(upper(text), 2), {{_white_space}}, '', 'g'), '') AS as_state,
       CASE WHEN text NOT IN ('', 'nan', 'None') THEN text END AS as_text
FROM numbers
