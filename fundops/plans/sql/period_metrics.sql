-- uses: pm
SELECT * FROM pm
