-- uses: rates
SELECT * FROM rates
