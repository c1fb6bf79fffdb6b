"""Jobs: each public function takes ``(spark, folder)`` -- the folder holding
the landing-zone tables -- and returns the job's result as a DataFrame."""
