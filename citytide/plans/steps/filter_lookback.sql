SELECT * FROM subway_arrivals WHERE {{in_lookback}}
