-- uses: curated_fact
SELECT * FROM raw_clean
