-- uses: counter_increases
SELECT site, series, window_end, increase AS restarts FROM counter_increases WHERE minutes = 60
