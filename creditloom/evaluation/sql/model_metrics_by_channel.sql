-- uses: segment_metrics
SELECT * FROM segment_metrics WHERE acquisition_channel IS NOT NULL
