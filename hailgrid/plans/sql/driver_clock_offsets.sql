-- uses: driver_clocks
SELECT * FROM driver_clocks
