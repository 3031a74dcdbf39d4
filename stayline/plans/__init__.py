"""Lazy DataFrame plans for the readmission model: stays, codes, readmissions, vitals and the mart."""
