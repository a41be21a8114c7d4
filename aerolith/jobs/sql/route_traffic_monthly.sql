-- Rows, passengers, freight and mail per month, route and carrier.
SELECT Year, Month, OriginAirportID, DestAirportID, UniqueCarrier, count(*) AS segments,
       CAST(sum(Passengers) AS BIGINT) AS passengers, CAST(sum(Freight) AS BIGINT) AS freight,
       CAST(sum(Mail) AS BIGINT) AS mail
FROM t_100_carrier
GROUP BY Year, Month, OriginAirportID, DestAirportID, UniqueCarrier
