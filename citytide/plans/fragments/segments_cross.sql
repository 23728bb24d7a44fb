least(s.x1, s.x2) <= greatest(t.x1, t.x2) AND greatest(s.x1, s.x2) >= least(t.x1, t.x2)
AND round((s.x2 - s.x1) * (t.y1 - s.y1) - (s.y2 - s.y1) * (t.x1 - s.x1), 14)
  * round((s.x2 - s.x1) * (t.y2 - s.y1) - (s.y2 - s.y1) * (t.x2 - s.x1), 14) < 0
AND round((t.x2 - t.x1) * (s.y1 - t.y1) - (t.y2 - t.y1) * (s.x1 - t.x1), 14)
  * round((t.x2 - t.x1) * (s.y2 - t.y1) - (t.y2 - t.y1) * (s.x2 - t.x1), 14) < 0
