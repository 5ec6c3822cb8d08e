-- uses: revenue_by_restaurant
SELECT *, rank() OVER (ORDER BY round(total_revenue::VARCHAR::DECIMAL(38, 18), 2) DESC NULLS LAST) AS revenue_rank
FROM revenue_by_restaurant
