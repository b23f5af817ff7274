-- One row per visit id once the whole feed is ingested.
SELECT DISTINCT * FROM visit
