-- uses: counter_increases
SELECT * EXCLUDE (minutes, labels) FROM counter_increases WHERE minutes = 5
