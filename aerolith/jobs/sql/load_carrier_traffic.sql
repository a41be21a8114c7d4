-- The stored traffic table: every input row with the nine declared columns and types.
SELECT CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month,
       CAST(OriginAirportID AS INTEGER) AS OriginAirportID, CAST(DestAirportID AS INTEGER) AS DestAirportID,
       CAST(UniqueCarrier AS VARCHAR) AS UniqueCarrier, CAST(Passengers AS INTEGER) AS Passengers,
       CAST(Freight AS INTEGER) AS Freight, CAST(Mail AS INTEGER) AS Mail, CAST(Distance AS INTEGER) AS Distance
FROM t_100_carrier
