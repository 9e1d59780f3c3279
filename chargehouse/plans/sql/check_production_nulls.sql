SELECT id_sub_category, id_sub_category IN (1, 3, 6, 8) AS production_expected,
       count(*) AS n_plants, count(avg_monthly_production_kwh) AS n_with_production,
       if(production_expected, n_plants - n_with_production, n_with_production) AS violations
FROM fact_plants
GROUP BY id_sub_category
