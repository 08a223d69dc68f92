"""Models learned from the data itself: imputation, outliers, record linkage and validation rules."""
