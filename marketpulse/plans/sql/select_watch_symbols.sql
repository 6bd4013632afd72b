-- Landed bar responses of watch-list tickers, tickers upper-cased.
SELECT seq, upper(symbol) AS symbol, fetched_at
FROM intraday_responses
WHERE upper(symbol) IN (SELECT symbol FROM entities)
