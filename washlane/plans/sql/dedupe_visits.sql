-- One row per visit.
SELECT DISTINCT * FROM visit
