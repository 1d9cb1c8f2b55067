-- uses: segment_by_grade, channel_economics, cohort_vintage
SELECT 'grade' AS report, row_no, risk_grade AS segment, customers, delinquency_pct, avg_return, assessment AS remark
FROM segment_by_grade
UNION ALL
SELECT 'channel', row_no, channel, customers, delinquency_pct, avg_return, unit_economics FROM channel_economics
UNION ALL
SELECT 'cohort', row_no, cohort_quarter, customers, delinquency_pct, avg_return, trend FROM cohort_vintage
