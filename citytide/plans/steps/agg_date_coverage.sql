{{date_coverage}}
