-- uses: dp
SELECT * FROM dp
