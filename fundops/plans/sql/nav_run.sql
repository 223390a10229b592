-- uses: nav
SELECT * FROM nav
