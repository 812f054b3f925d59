"""Conformed specialty, region and recruiter dimensions shared by all marts."""
