"""Query plans: the deploy star, DORA metrics, dashboard reports and analyses."""
