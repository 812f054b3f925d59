"""The monthly KPI tables: health, staffing risk, spend, quality, decline reasons and capacity."""
