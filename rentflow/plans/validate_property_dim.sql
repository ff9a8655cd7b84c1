-- Properties with non-positive units or a market name or region off their market's usual pair.
WITH p AS (SELECT MarketKey, MarketName, RegionKey, count(*) AS n FROM properties GROUP BY ALL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MarketKey ORDER BY n DESC, MarketName, RegionKey) AS rn FROM p) WHERE rn = 1)
SELECT pr.PropertyKey, 'NONPOSITIVE_UNITS' AS issue FROM properties pr WHERE coalesce(pr.TotalUnits <= 0, true)
UNION ALL
SELECT pr.PropertyKey, 'MARKET_MISMATCH' FROM properties pr JOIN c ON c.MarketKey = pr.MarketKey
WHERE pr.MarketName IS DISTINCT FROM c.MarketName OR pr.RegionKey IS DISTINCT FROM c.RegionKey
