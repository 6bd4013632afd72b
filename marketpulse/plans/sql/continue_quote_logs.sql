-- with: compact_quote_logs, latest_quote_per_time
SELECT symbol, ts, day, day_open AS open, day_high AS high, day_low AS low, last_price AS close, day_volume AS volume, true AS polled
FROM latest_quote_per_time
UNION ALL
SELECT symbol, ts, day, open, high, low, close, volume, false
FROM compact_quote_logs l WHERE NOT EXISTS (SELECT 1 FROM latest_quote_per_time q WHERE q.symbol = l.symbol AND q.ts = l.ts)
