-- Raw Cancelled text beside the flag: true exactly when it is a number equal to 1.
SELECT src_file, Cancelled AS Cancelled_raw,
       coalesce(regexp_full_match(Cancelled, '\s*\+?0*1(\.0+)?\s*'), false) AS Cancelled
FROM ontime_raw
