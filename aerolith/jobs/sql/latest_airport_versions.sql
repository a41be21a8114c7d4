-- The current version of each airport: marked current with the greatest sequence id, else the greatest.
SELECT r.* FROM (
  SELECT max_by(m, (m.AirportIsLatest, m.AirportSeqID)) AS r
  FROM master_coordinates AS m
  GROUP BY m.AirportID
)
