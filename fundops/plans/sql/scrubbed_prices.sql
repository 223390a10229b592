-- uses: scrub
SELECT * FROM scrub
