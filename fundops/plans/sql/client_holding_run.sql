-- uses: hold
SELECT * FROM hold
