"""Domain jobs built from the operators: readmission, occupancy, day surgery, comorbidity, population."""
