(a.x1 - b.x1) * (a.x1 - b.x1) + (a.x2 - b.x2) * (a.x2 - b.x2) + (a.x3 - b.x3) * (a.x3 - b.x3)
  + (a.x4 - b.x4) * (a.x4 - b.x4) + (a.x5 - b.x5) * (a.x5 - b.x5) + (a.x6 - b.x6) * (a.x6 - b.x6)
  + (a.x7 - b.x7) * (a.x7 - b.x7) + (a.x8 - b.x8) * (a.x8 - b.x8) + (a.x9 - b.x9) * (a.x9 - b.x9)
