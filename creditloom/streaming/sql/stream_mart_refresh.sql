-- uses: mart_portfolio
SELECT * FROM mart_portfolio
