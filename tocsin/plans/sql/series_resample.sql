-- uses: labelled_steps
SELECT * EXCLUDE (labels) FROM labelled_steps
