SELECT * FROM high_risk_oncology
