SELECT * FROM refine_lab_results
