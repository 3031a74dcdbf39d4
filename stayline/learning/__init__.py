"""Machine learning models trained on the mart, diagnosis codes and vital-sign readings."""
