-- malformed (not JSON), missing_field (no Time Series (1min) object) or NULL per response.
SELECT seq, upper(symbol) AS symbol,
       CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'malformed'
            WHEN coalesce(try(json_type(payload, '$."Time Series (1min)"')), '') <> 'OBJECT'
              THEN 'missing_field'
       END AS error
FROM intraday_responses
