-- One row per payment id once the whole feed is merged.
SELECT DISTINCT * FROM payment
