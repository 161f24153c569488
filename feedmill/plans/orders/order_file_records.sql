-- Every record of every order file, the header being number 0, with its typed fields and its problem.
WITH files AS (
    SELECT file_id, run_at,
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM order_files
), split AS (
    SELECT file_id, run_at, place - 1 AS record_no, record,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS written
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM files)
), typed AS (
    SELECT *,
           [if(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, field) FOR field IN written] AS f,
           if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
           if(strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4], try_cast(f[4] AS TIMESTAMP), NULL)
               AS date,
           if(regexp_full_match(f[5], '-?[0-9]+'), try_cast(f[5] AS INT), NULL) AS amount
    FROM split
)
SELECT file_id, record_no, run_at, id, f[2] AS uuid, f[3] AS good_title, date, amount, f[6] AS username,
       f[7] AS email, record,
       bool_or(
           record_no = 0
           AND written = ['id заказа', 'uuid заказа', 'название товара', 'дата заказа', 'количество', 'ФИО', 'email']
       ) OVER (PARTITION BY file_id) AS has_header,
       CASE WHEN record_no = 0 THEN 'header'
            WHEN len(f) != 7 THEN 'wrong_width'
            WHEN [id IS NULL, date IS NULL, amount IS NULL] != [f[1] IS NULL, f[4] IS NULL, f[5] IS NULL]
                THEN 'wrong_type'
       END AS problem
FROM typed
