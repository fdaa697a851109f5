-- The cells of the integer columns that hold a number: its exact value, or its fault.
WITH split AS (
    SELECT *, regexp_extract(
        trimmed,
        '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
        ['sign', 'whole', 'fraction', 'exponent']
    ) AS part
    FROM {{trimmed_cells}}
    WHERE column_name LIKE 'duree%' OR column_name IN ('indice', 'raccrochage', 'numero_court')
), scaled AS (
    SELECT
        *,
        part.whole || part.fraction AS digits,
        trim(digits, '0') AS significant,
        length(part.whole) + coalesce(try_cast(part.exponent AS DOUBLE), 0)
            - length(rtrim(digits, '0')) AS zeros,
        regexp_full_match(trimmed, '(?i)[+-]?inf(inity)?') AS is_infinite
    FROM split
)
SELECT
    row_id, column_name, file_name, raw_value,
    CASE
        WHEN is_infinite THEN NULL
        WHEN significant = '' THEN 0
        WHEN zeros BETWEEN 0 AND 19
            THEN try_cast(part.sign || significant || repeat('0', zeros::INT) AS BIGINT)
    END AS number,
    CASE
        WHEN is_infinite THEN 'infinite'
        WHEN number IS NULL THEN if(zeros < 0, 'fraction', 'out_of_range')
    END AS fault
FROM scaled
WHERE digits <> '' OR is_infinite
