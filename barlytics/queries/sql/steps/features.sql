$series,
$indicators
