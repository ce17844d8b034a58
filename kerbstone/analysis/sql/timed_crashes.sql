-- A time is valid if printing it in the format that it was read with gives the text back.
WITH parsed AS (
    SELECT *, try_strptime(crash_date_time, ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS guess
    FROM {{stg_crash}}
)
SELECT * EXCLUDE (guess),
    CASE WHEN year(guess) >= 1 AND crash_date_time IN (
        strftime(guess, '%d/%m/%Y %H:%M:%S'), strftime(guess, '%Y-%m-%d %H:%M:%S')
    ) THEN guess END AS crash_at
FROM parsed
