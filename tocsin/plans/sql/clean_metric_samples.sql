-- uses: labelled_samples
SELECT * EXCLUDE (labels) FROM labelled_samples
