"""Daily KPIs: margin, risk and intervention priority of every plot, and the jobs that load them."""
