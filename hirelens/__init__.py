"""Audits, conformed dimensions and KPI marts for recruiting data, on PySpark."""
