-- Rows, rows landing over an hour late and the largest delay per creation day.
WITH t AS (
  SELECT ingested_at, try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS tz FROM tweets
)
SELECT CAST(timezone('UTC', tz) AS DATE) AS day, count(*) AS rows,
       sum(CASE WHEN epoch_us(ingested_at) - epoch_us(tz) > 3600000000 THEN 1 ELSE 0 END) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(tz)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM t WHERE tz IS NOT NULL
GROUP BY 1
