"""End-to-end jobs that read an input path, write reports and save a model.

Every job also returns its main result as a DataFrame. Output and model paths must be new.
"""
