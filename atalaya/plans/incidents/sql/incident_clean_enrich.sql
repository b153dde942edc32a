SELECT * FROM cleaned_reports
