-- Distinct valid readings with UTC date.
SELECT DISTINCT *, CAST(timezone('UTC', measurement_tstamp) AS DATE) AS date FROM traffic WHERE speed > 0
