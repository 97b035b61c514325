from audiencemill.cli import main

raise SystemExit(main())
