-- datasets: cover
SELECT * FROM coded_plots
