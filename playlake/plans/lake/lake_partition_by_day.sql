SELECT * FROM dated_lake
