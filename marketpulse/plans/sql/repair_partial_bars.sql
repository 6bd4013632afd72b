-- with: parse_intraday_bars, scan_bar_store
, finished AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) AS place
  FROM (SELECT *, max(ts) OVER (PARTITION BY seq) AS newest FROM parse_intraday_bars)
  WHERE ts < newest AND open + high + low + close + volume IS NOT NULL
)
SELECT s.symbol, s.ts, s.day, coalesce(f.open, s.open) AS open, coalesce(f.high, s.high) AS high, coalesce(f.low, s.low) AS low,
       coalesce(f.close, s.close) AS close, coalesce(f.volume, s.volume) AS volume,
       f.ts IS NOT NULL AND (f.open IS DISTINCT FROM s.open OR f.high IS DISTINCT FROM s.high OR f.low IS DISTINCT FROM s.low
                             OR f.close IS DISTINCT FROM s.close OR f.volume IS DISTINCT FROM s.volume) AS repaired
FROM scan_bar_store s LEFT JOIN finished f ON f.symbol = s.symbol AND f.ts = s.ts AND f.place = 1
