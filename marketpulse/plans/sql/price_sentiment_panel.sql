-- with: merge_bars_keep_stored, quote_pages_to_filled_minutes, entity_minute_sentiment
, prices AS (
  SELECT 'NASDAQ' AS exchange, upper(symbol) AS symbol, ts AS minute, close AS price, false AS is_filled FROM merge_bars_keep_stored
  UNION ALL
  SELECT 'NSE', upper(symbol), minute, last_price, is_filled FROM quote_pages_to_filled_minutes
),
priced AS (
  SELECT e.entity, p.minute, p.price, p.is_filled
  FROM entities e JOIN prices p ON p.exchange = e.exchange AND p.symbol = upper(e.symbol)
)
SELECT entity, e.symbol, CAST(minute AS DATE) AS day, minute, price, is_filled, avg_net_sentiment
FROM priced FULL JOIN entity_minute_sentiment USING (entity, minute) JOIN entities e USING (entity)
