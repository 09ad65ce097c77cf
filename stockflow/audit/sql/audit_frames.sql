SELECT * FROM opened_frames
