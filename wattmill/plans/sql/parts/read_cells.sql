-- Reads the column "field" of a relation "cells" as a time, as a number and as a label.
read_cells AS (
    SELECT *,
           field IS NULL OR field IN (
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS missing,
           CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]?\d')
               AND field NOT LIKE '%/0000 %'
                THEN try_strptime(field, '%d/%m/%Y %H:%M') END AS as_time,
           CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(trim(field) AS DOUBLE))
                THEN TRY_CAST(trim(field) AS DOUBLE) END AS as_number,
           CASE WHEN NOT missing THEN coalesce(array_to_string(list_transform(
                    regexp_extract_all(regexp_replace(field, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'),
                        '\pL+|\PL+'),
                    lambda word: upper(word[1]) || lower(word[2:])), ''), '') END AS as_label
    FROM cells
)
