-- uses: curated_fact
SELECT category, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_samp(weather_temp_f) > 0 AND var_samp(units_sold) > 0
       THEN covar_samp(weather_temp_f, units_sold) / sqrt(var_samp(weather_temp_f) * var_samp(units_sold)) END AS correlation,
  CASE WHEN COUNT(*) >= 2 AND var_samp(weather_temp_f) > 0 AND var_samp(units_sold) > 0
       THEN covar_samp(weather_temp_f, units_sold) / var_samp(weather_temp_f) END AS slope
FROM fact WHERE units_sold IS NOT NULL AND weather_temp_f IS NOT NULL GROUP BY category
