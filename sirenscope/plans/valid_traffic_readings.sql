-- Traffic rows with a usable speed.
SELECT * FROM traffic WHERE speed > 0
