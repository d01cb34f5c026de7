-- uses: curated_fact
SELECT * FROM fact
