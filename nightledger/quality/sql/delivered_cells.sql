-- include declared_columns
-- Common tables: every declared column of every well-formed line, and the rules they break.
, split AS (
    SELECT *, string_split(header_line, ',') AS header,
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM import_lines
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
), raw_cells AS (
    SELECT *, fields[list_position(header, column_name)] AS raw
    FROM split JOIN declared USING (table_name)
    WHERE len(fields) = len(header)
), text_cells AS (
    SELECT *, raw IS NULL AS defaulted,
        CASE WHEN raw IS NULL THEN fallback
            WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
            ELSE nullif(raw, '') END AS text
    FROM raw_cells
), cells AS MATERIALIZED (
    SELECT line_id, table_name, csv_line, column_name, is_key, required, fallback, parent,
        defaulted, text,
        CASE WHEN text IS NULL THEN NULL
            WHEN kind = 'date' THEN
                if(regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                    AND year(try_cast(text AS DATE)) >= 1, NULL, 'bad_format')
            WHEN kind IN ('smallint', 'int', 'bigint')
                AND NOT regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN 'bad_format'
            WHEN kind IN ('amount', 'factor')
                AND NOT regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'bad_format'
            WHEN kind = 'smallint' AND try_cast(text AS SMALLINT) IS NULL
                OR kind = 'int' AND try_cast(text AS INTEGER) IS NULL
                OR kind = 'bigint' AND try_cast(text AS BIGINT) IS NULL
                OR kind = 'amount' AND regexp_matches(text, '^[ +-]*0*([1-9][0-9]{8}|9{8}\.99[5-9])')
                OR kind = 'factor' AND regexp_matches(text, '^[ +-]*0*([1-9][0-9]{2}|99\.99[5-9])')
                THEN 'out_of_range'
            WHEN length(text) > try_cast(kind AS INTEGER) THEN 'too_long'
        END AS problem,
        if(problem IS NULL, text, NULL) AS fitting
    FROM text_cells
), breaches AS (
    SELECT own.line_id, own.table_name, own.column_name,
        CASE WHEN own.column_name IN ('star_rating', 'rating')
                    AND try_cast(own.fitting AS INTEGER) NOT BETWEEN 1 AND 5
                OR own.column_name IN ('base_price', 'amount')
                    AND try_cast(own.fitting AS DECIMAL(18, 2)) < 0
                OR own.column_name = 'price_multiplier'
                    AND try_cast(own.fitting AS DECIMAL(18, 2)) <= 0
                THEN 'range'
            WHEN NOT list_contains(
-- include allowed_words
                [own.column_name], own.fitting)
                THEN 'domain'
            WHEN try_cast(own.fitting AS DATE) - try_cast(opening.fitting AS DATE)
                < MAP {'check_out_date': 1, 'end_date': 0}[own.column_name]
                THEN 'date_order'
        END AS rule_kind
    FROM cells own
    LEFT JOIN (FROM cells WHERE column_name IN ('check_in_date', 'start_date')) opening USING (line_id)
    WHERE rule_kind IS NOT NULL
)
