-- Listings more than five median absolute deviations from their group median.
-- DuckDB SQL over the raw tables registered as views under their names.
WITH r AS (
  SELECT listing_id, make, model, vehicle_year, price_sek,
         row_number() OVER (PARTITION BY make, model, vehicle_year ORDER BY price_sek) AS pos,
         count(*) OVER (PARTITION BY make, model, vehicle_year) AS n
  FROM vehicle_listings
), m AS (
  SELECT make, model, vehicle_year,
         CAST(CASE WHEN max(n) % 2 = 1 THEN max(price_sek) FILTER (WHERE pos = (n + 1) // 2)
              ELSE (max(price_sek) FILTER (WHERE pos = n // 2) + max(price_sek) FILTER (WHERE pos = n // 2 + 1)) * CAST(0.5 AS DECIMAL(2,1)) END AS DECIMAL(22,8)) AS median_price
  FROM r GROUP BY 1, 2, 3
), d AS (
  SELECT r.listing_id, r.make, r.model, r.vehicle_year, r.price_sek, m.median_price,
         abs(r.price_sek - m.median_price) AS dev
  FROM r JOIN m USING (make, model, vehicle_year)
), dr AS (
  SELECT *, row_number() OVER (PARTITION BY make, model, vehicle_year ORDER BY dev) AS pos,
         count(*) OVER (PARTITION BY make, model, vehicle_year) AS n
  FROM d
), mad AS (
  SELECT make, model, vehicle_year,
         CAST(CASE WHEN max(n) % 2 = 1 THEN max(dev) FILTER (WHERE pos = (n + 1) // 2)
              ELSE (max(dev) FILTER (WHERE pos = n // 2) + max(dev) FILTER (WHERE pos = n // 2 + 1)) * CAST(0.5 AS DECIMAL(2,1)) END AS DECIMAL(22,8)) AS mad
  FROM dr GROUP BY 1, 2, 3
)
SELECT d.listing_id, d.price_sek, d.median_price, mad.mad, CAST(d.dev AS DOUBLE) / CAST(mad.mad AS DOUBLE) AS score
FROM d JOIN mad USING (make, model, vehicle_year)
WHERE mad.mad > 0 AND d.dev > mad.mad * 5
