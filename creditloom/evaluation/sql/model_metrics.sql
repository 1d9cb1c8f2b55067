-- uses: segment_metrics
SELECT * EXCLUDE (acquisition_channel) FROM segment_metrics WHERE acquisition_channel IS NULL
