-- uses: brk
SELECT * FROM brk
