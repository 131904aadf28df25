"""The daily pipeline from landed CSV files through the Bronze and Silver layers to the Gold marts."""
